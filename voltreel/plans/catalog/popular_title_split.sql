SELECT if(title IN ('Ombrelth River', 'Quillmarsh Lanterns', 'Kites over Drenmoor'), 'favorite', 'other')
        AS target,
    title, release_date, mpaa_rating, genres
FROM videos
