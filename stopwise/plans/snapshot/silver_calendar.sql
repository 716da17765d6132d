-- uses: typed_calendar
SELECT * EXCLUDE (batch_id, in_latest, is_sound) FROM typed_calendar WHERE in_latest AND is_sound
