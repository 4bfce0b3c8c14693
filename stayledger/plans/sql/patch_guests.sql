SELECT * EXCLUDE (last_seq) FROM patched_guests
