SELECT place, title, added_date FROM ({{latest_five_per_actor}}) WHERE actor = 'Orvane Teskilo'
