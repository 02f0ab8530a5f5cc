"""trendlift: trend and audience analytics on labelled social-media posts, on Spark.

From tables of authors, post images and the labels an image detector put on
them, the package derives engagement and content features, assigns authors
to segments, detects seasonal and per-label trends (each a set of authors)
and measures by lift how strongly each segment is represented in each trend.
"""

__version__ = "0.1.0"
