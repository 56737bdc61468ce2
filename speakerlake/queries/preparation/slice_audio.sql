-- Uses: cut_chunks
SELECT path, segment_index, chunk_index, label, sample_rate, n_frames, pcm_sha256
FROM cut_chunks
WHERE origin = 'annotation'
