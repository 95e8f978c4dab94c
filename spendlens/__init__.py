"""Spending profiles and recommendations as Spark jobs.

Turns card payments into per-user category shares, classifies spenders with
multinomial naive Bayes, learns type-to-type affinities with neighbourhood
collaborative filtering (evaluated with NDCG), and scores rental listings and
financial products for whole tables of users.  Every job is a DataFrame plan:
the Catalyst optimizer chooses joins, pushes filters and prunes columns.
"""

__version__ = "0.1.0"
