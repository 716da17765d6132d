-- uses: typed_frequencies
SELECT * EXCLUDE (batch_id, in_latest, is_sound) FROM typed_frequencies WHERE in_latest AND is_sound
