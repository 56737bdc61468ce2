-- Plain files give the dataset that a table of them gives.
-- Uses: stream_clip_ingest
SELECT * FROM stream_clip_ingest
