SELECT * FROM clean_media
