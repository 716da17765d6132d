-- uses: typed_stop_times
SELECT * EXCLUDE (batch_id, in_latest, is_sound) FROM typed_stop_times WHERE in_latest AND is_sound
