SELECT * FROM segment_mentions JOIN publication_dates USING (video_id)
