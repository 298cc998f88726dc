SELECT post_id, text FROM posts WHERE list_has_any(list_transform(regexp_split_to_array(text, '[^\p{L}\p{N}_]+'), lambda t: lower(t)), ['metro', 'greve'])
