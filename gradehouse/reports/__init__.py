"""The 30 standard reports. Each builds a DataFrame from a :class:`gradehouse.star.Star`."""
