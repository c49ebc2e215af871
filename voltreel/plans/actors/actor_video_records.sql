SELECT added_date, title, description FROM videos_by_actor WHERE actor = 'Orvane Teskilo'
