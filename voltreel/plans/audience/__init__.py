"""Jobs on user activity: clicks, ratings and the text feed."""
