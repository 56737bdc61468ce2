-- The stream ends where one batch over the whole log does.
-- Uses: vote_speakers
SELECT * FROM vote_speakers
