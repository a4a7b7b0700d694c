"""Default countries to monitor when the configuration does not specify any."""

_BRICS = "BRICS+"
_WEST = "OTAN / Ocidente"
_MIDDLE_EAST = "Oriente Médio / Eixo"
_EASTERN_EUROPE = "Leste Europeu (Conflito)"
_LATIN_AMERICA = "América Latina (Monitoramento)"

# Each entry is (search term in cleaned text, English name for the map, display name, bloc).
DEFAULT_COUNTRIES = (
    ("russia", "Russia", "Rússia", _BRICS),
    ("ucrania", "Ukraine", "Ucrânia", _EASTERN_EUROPE),
    ("ira", "Iran", "Irã", _MIDDLE_EAST),
    ("israel", "Israel", "Israel", _MIDDLE_EAST),
    ("china", "China", "China", _BRICS),
    ("venezuela", "Venezuela", "Venezuela", _LATIN_AMERICA),
    ("brasil", "Brazil", "Brasil", _BRICS),
    ("eua", "United States", None, _WEST),
    ("estados unidos", "United States", "EUA", _WEST),
    ("siria", "Syria", None, _MIDDLE_EAST),
    ("libano", "Lebanon", "Líbano", _MIDDLE_EAST),
    ("iemen", "Yemen", None, _MIDDLE_EAST),
    ("palestina", "Palestine", "Palestina", _MIDDLE_EAST),
    ("taiwan", "Taiwan", None, None),
    ("coreia", "North Korea", None, None),
    ("japao", "Japan", None, None),
    ("india", "India", "Índia", _BRICS),
    ("reino unido", "United Kingdom", "Reino Unido", _WEST),
    ("franca", "France", "França", _WEST),
    ("alemanha", "Germany", None, _WEST),
    ("italia", "Italy", None, _WEST),
    ("espanha", "Spain", None, _WEST),
    ("portugal", "Portugal", None, _WEST),
    ("canada", "Canada", None, _WEST),
    ("mexico", "Mexico", None, None),
    ("colombia", "Colombia", None, None),
    ("argentina", "Argentina", None, None),
    ("chile", "Chile", None, None),
    ("cuba", "Cuba", None, _LATIN_AMERICA),
    ("egito", "Egypt", None, None),
    ("arabia saudita", "Saudi Arabia", None, _MIDDLE_EAST),
    ("turquia", "Turkey", None, _MIDDLE_EAST),
    ("paquistao", None, None, None),
    ("afeganistao", "Afghanistan", None, None),
    ("nigeria", "Nigeria", None, None),
    ("africa do sul", None, None, None),
)
