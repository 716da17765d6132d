-- uses: typed_stops
SELECT * EXCLUDE (batch_id, in_latest, is_sound) FROM typed_stops WHERE in_latest AND is_sound
