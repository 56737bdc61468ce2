-- Plain files give the clips that a table of them gives.
-- Uses: read_labeled_clips
SELECT * FROM read_labeled_clips
