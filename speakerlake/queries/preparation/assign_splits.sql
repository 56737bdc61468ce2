-- Uses: conversation_splits
SELECT example_id, conversation_id, drawn.split
FROM prepared_examples JOIN conversation_splits drawn USING (conversation_id)
