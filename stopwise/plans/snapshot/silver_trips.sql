-- uses: typed_trips
SELECT * EXCLUDE (batch_id, in_latest, is_sound) FROM typed_trips WHERE in_latest AND is_sound
