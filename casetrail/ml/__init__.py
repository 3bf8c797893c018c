"""Models over the star and the analyst extract, built with Spark MLlib.

Case features and labels come from the star; clustering picks k by silhouette,
a class-weighted random forest predicts verdicts, and the analyst extract feeds
geographic clustering and a topic model of narratives.
"""
