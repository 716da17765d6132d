-- uses: typed_shapes
SELECT * EXCLUDE (batch_id, in_latest, is_sound) FROM typed_shapes WHERE in_latest AND is_sound
