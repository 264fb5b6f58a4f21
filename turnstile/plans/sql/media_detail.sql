SELECT id, published_at, title, media_name, url FROM clean_media
