SELECT * FROM guests
