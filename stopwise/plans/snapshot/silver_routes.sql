-- uses: typed_routes
SELECT * EXCLUDE (batch_id, in_latest, is_sound) FROM typed_routes WHERE in_latest AND is_sound
