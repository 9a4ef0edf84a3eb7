"""Restartable streaming forms of the ratings load, rating counts and weekly film chart."""

from marquee.streaming.ratings import (
    load_ratings_stream,
    ratings_stream,
    read_rating_counts,
    read_weekly_chart,
    run_rating_counts,
    run_weekly_chart,
    start_rating_counts,
    start_ratings_load,
    start_weekly_chart,
)

__all__ = [
    "load_ratings_stream",
    "ratings_stream",
    "read_rating_counts",
    "read_weekly_chart",
    "run_rating_counts",
    "run_weekly_chart",
    "start_rating_counts",
    "start_ratings_load",
    "start_weekly_chart",
]
