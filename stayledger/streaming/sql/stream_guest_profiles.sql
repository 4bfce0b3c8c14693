SELECT * EXCLUDE (patches) FROM patched_guests
