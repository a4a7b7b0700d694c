"""Labelled sentences for training the span model when no annotated text is available. All values are synthetic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# In a template, each of these placeholders is replaced by one random character from its alphabet.
_ALPHABETS = {
    "#": "0123456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "%": "0123456789abcdef",
    "!": "0123456789ABCDEF",
    "*": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}
_CARDS = ("#" * 16, "#" * 16, "#" * 15, "#### #### #### ####", "####-####-####-####")
_LOCAL_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "(##) #####-####",
    "0## #### ####",
)
_HEX_STRINGS = ("%" * 32, "%" * 40, "%" * 64, "!" * 32, "!" * 40)

# Each entry is (PII kind or None for negative examples, context cues that may precede the value, value templates).
_TEMPLATE_FAMILIES = (
    (
        "email",
        ("", "Email: ", "write to "),
        ("~~~~~.##@~~~~#.~~~~~~~.com", "~~~_~~~~@~~~~~.org"),
    ),
    (
        "email",
        ("", "contact "),
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~~(at)~~~~.de",
            "~~~~## (at) ~~~ (dot) org",
        ),
    ),
    (
        "ip",
        ("", "from IP ", "host "),
        ("1##.##.1##.#", "##.1##.#.##", "%%%%:" * 7 + "%%%%", "2001:db8::%%%%:%%%"),
    ),
    ("card", ("", "", "", "card number ", "Visa ", "paid with "), _CARDS),
    (
        "phone",
        ("", "call ", "Tel. ", "mobile: "),
        ("+# (###) ###-####", "+## ## #### ####", "+###########"),
    ),
    ("phone", ("", "call ", "Tel. ", "phone number "), _LOCAL_PHONES),
    ("ssn", ("", "SSN ", "social security no. "), ("###-##-####",)),
    (
        "iban",
        ("", "IBAN ", "account "),
        ("^^## #### #### #### #### ##", "^^##^^^^##############"),
    ),
    (
        "secret",
        ('token = "', "api_key: ", "password: ", "SECRET=", "Bearer "),
        (*_HEX_STRINGS, "*" * 24, "*" * 48),
    ),
    ("secret", ("",), ("~~~_" + "*" * 36, "~~-" + "*" * 40)),
    (
        None,
        ("order no. ", "tracking number ", "Serial ", "invoice "),
        (*_CARDS, "###-###-####", "###-##-####"),
    ),
    (
        None,
        ("", "in ", "about ", "call ", "card "),
        ("##", "####", "######", "## ###", "####-##-##", "####-####"),
    ),
    (
        None,
        ("", "ISBN ", "total "),
        (
            "978-#-##-######-#",
            "1############",
            "### ### ###",
            "## ## ## ## ## ## ## ##",
        ),
    ),
    (
        None,
        ("", "", "card "),
        ("#" * 20, "#" * 28, "#" * 19 + " " + "#" * 13, "##### " * 7 + "###", "#" * 50),
    ),
    (
        None,
        ("", "at ", "version "),
        ("##:##:##", "#:##:##", "#.#.9###.##", "##.#.7##.####"),
    ),
    (
        None,
        ("", "commit ", "checksum: ", "sha "),
        (*_HEX_STRINGS, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
    ),
    (
        None,
        ("", "", "the key "),
        (
            "~" * 20 + "#",
            "^" + "~" * 32 + "##",
            "^" * 22 + "#",
            "~~~~~~-##-~~~~~~~-~~~~~~",
        ),
    ),
    (
        None,
        ("", "", "the key "),
        (
            "^" + "~" * 45 + "#",
            "^" * 38 + "_#",
            "^~~~~" * 5 + "#",
            "^~~~~~~" * 7 + "##",
        ),
    ),
    (
        None,
        ("", "file "),
        (
            "~~~/~~~~~/~~~~_~~~~/~~~~~#",
            "~~~~~~_####-##-##_~~~~~",
            "~~~~~~~~~~~~~~~~~~~~##",
        ),
    ),
)
_PREFIXES = (
    "",
    "Yesterday it read ",
    "And so on.\n",
    "She wrote down the following, ",
    "da war noch ",
)
_SUFFIXES = (
    "",
    ".",
    '" and so on',
    ", as was said",
    " is what it showed.",
    "!!",
    "\nNext line",
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 8000
) -> DataFrame:
    """Generate ``text`` sentences with one value each. ``spans`` holds the value's offsets and kind if it is PII."""

    def hash_index(size: Column, *salt: Column) -> Column:
        return F.pmod(F.xxhash64("id", *salt), size).cast("int")

    def sample_from(choices: Column, salt: str) -> Column:
        return choices[hash_index(F.size(choices), F.lit(salt))]

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            F.map_from_arrays(F.lit([*_ALPHABETS]), F.lit([*_ALPHABETS.values()]))[
                char
            ],
            char,
        )
        return F.substring(alphabet, 1 + hash_index(F.length(alphabet), position), 1)

    families = (
        F.struct(
            F.lit(kind).cast("string").alias("kind"),
            F.lit([*cues]).alias("cues"),
            F.lit([*templates]).alias("forms"),
        )
        for kind, cues, templates in _TEMPLATE_FAMILIES
    )
    sampled_families = spark.range(num_examples).withColumn(
        "family", sample_from(F.array(*families), "family")
    )
    sentence_parts = sampled_families.select(
        "family.kind",
        F.concat(
            sample_from(F.lit([*_PREFIXES]), "opening"),
            sample_from(F.col("family.cues"), "cue"),
        ).alias("lead"),
        F.array_join(
            F.transform(
                F.split(sample_from(F.col("family.forms"), "form"), ""),
                fill_placeholder,
            ),
            "",
        ).alias("value"),
        sample_from(F.lit([*_SUFFIXES]), "closing").alias("tail"),
    )
    span = "struct(length(lead) AS start, length(lead) + length(value) AS end, kind)"
    return sentence_parts.selectExpr(
        "concat(lead, value, tail) AS text",
        f"if(kind IS NULL, array(), array({span})) AS spans",
    )
