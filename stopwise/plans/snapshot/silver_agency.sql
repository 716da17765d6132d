-- uses: typed_agency
SELECT * EXCLUDE (batch_id, in_latest, is_sound) FROM typed_agency WHERE in_latest AND is_sound
