"""seasonkit: season-by-season football statistics as Spark DataFrame jobs.

Stored web pages and JSON feed responses become typed player, team and game
tables; feature tables combine career-to-date aggregates, team context and
year-over-year change with next season's points as label.
"""

__version__ = "0.1.0"
