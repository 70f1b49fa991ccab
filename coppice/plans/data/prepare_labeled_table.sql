SELECT * FROM census
