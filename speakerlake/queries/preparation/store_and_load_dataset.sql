SELECT example_id, instance, conversation_id, label, origin, sha256(audio) AS audio_sha256
FROM prepared_examples
WHERE split = 'valid'
