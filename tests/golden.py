"""A small hand-built fixture with expected outputs of the four reports.

2024-01-01 is a Monday.  Values were worked out by hand in exact fractions;
``None`` is NULL.  The rows cover repeated conversions, a Sunday conversion,
orders on window days -1, 0, 34 and 35, zero and missing spend, spend without
conversions, zero and NULL targets, a skipped series week and a NULL country.
"""

from __future__ import annotations

CONVERSIONS = [
    (1, "2024-01-01", "US", "search"),
    (2, "2024-01-07", "US", "search"),
    (3, "2024-01-02", "US", "social"),
    (4, "2024-01-03", "US", "email"),
    (5, "2024-01-04", "US", "video"),
    (6, "2024-01-08", "US", "search"),
    (7, "2024-01-22", "US", "search"),
    (8, "2024-01-01", "DE", "search"),
    (8, "2024-01-03", "DE", "search"),
    (9, "2024-01-02", "DE", "social"),
    (10, "2024-01-08", "DE", "search"),
    (11, "2024-01-01", None, "search"),
]

ORDERS = [
    (101, 1, "2023-12-31", 500),
    (102, 1, "2024-01-01", 40),
    (103, 1, "2024-02-04", 110),
    (104, 1, "2024-02-05", 70),
    (105, 3, "2024-01-10", 50),
    (106, 3, "2024-01-11", 30),
    (107, 4, "2024-01-05", 30),
    (108, 5, "2024-01-06", 20),
    (109, 6, "2024-01-09", 10),
    (110, 8, "2024-01-04", 50),
    (111, 99, "2024-01-04", 999),
]

SPEND = [
    ("2024-01-01", "US", "search", 60),
    ("2024-01-01", "US", "search", 40),
    ("2024-01-01", "US", "social", 80),
    ("2024-01-01", "US", "video", 0),
    ("2024-01-01", "US", "display", 20),
    ("2024-01-08", "US", "search", 50),
    ("2024-01-15", "US", "search", 30),
    ("2024-01-01", "DE", "search", 40),
    ("2024-01-01", None, "search", 10),
]

TARGETS = [
    ("2024-01-01", "US", "search", 4, 100, 50),
    ("2024-01-08", "US", "search", 1, 100, 50),
    ("2024-01-15", "US", "search", 2, 60, 50),
    ("2024-01-22", "US", "search", 2, 0, 0),
    ("2024-02-05", "US", "search", 0, 100, 50),
    ("2024-02-12", "US", "search", 2, 100, None),
    ("2024-01-01", "DE", "search", 2, 50, 40),
    ("2024-01-08", "DE", "search", 2, 50, 40),
]

N = None

METRICS_VS_TARGETS = [
    ("2024-01-01", "DE", "search", 1, 2, -1, 0.5, 40, 50, -10, 0.8, 60, 40, 20, 1.5),
    ("2024-01-01", "US", "search", 2, 4, -2, 0.5, 100, 100, 0, 1, 310, 50, 260, 6.2),
    ("2024-01-08", "DE", "search", 1, 2, -1, 0.5, 0, 50, -50, 0, 0, 40, -40, 0),
    ("2024-01-08", "US", "search", 1, 1, 0, 1, 50, 100, -50, 0.5, -40, 50, -90, -0.8),
    ("2024-01-15", "US", "search", 0, 2, -2, 0, 30, 60, -30, 0.5, 0, 50, -50, 0),
    ("2024-01-22", "US", "search", 1, 2, -1, 0.5, 0, 0, 0, N, 0, 0, 0, N),
    ("2024-02-05", "US", "search", 0, 0, 0, N, 0, 100, -100, 0, 0, 50, -50, 0),
    ("2024-02-12", "US", "search", 0, 2, -2, 0, 0, 100, -100, 0, 0, N, N, N),
]

POST_CONVERSION_PROFITABILITY = [
    ("2024-01-01", N, "search", 1, 0, 1, 0, 0, N, N, N, 0, N, N),
    ("2024-01-01", "DE", "search", 1, 2, 0, 2, 0, 1, 20, 10, 100, 40, 40),
    ("2024-01-01", "DE", "social", 1, 0, 1, 0, 0, N, N, N, 0, N, N),
    ("2024-01-01", "US", "email", 1, 0, 1, 0, 0, N, N, N, 30, N, N),
    ("2024-01-01", "US", "search", 2, 2, 0, 1, 1, 0.5, 50, 25, 150, 50, 100),
    ("2024-01-01", "US", "social", 1, 1, 0, 1, 0, 1, 0, 0, 80, 80, 80),
    ("2024-01-01", "US", "video", 1, 1, 0, 1, 0, 1, 20, 20, 20, 0, 0),
    ("2024-01-08", "DE", "search", 1, 0, 1, 0, 0, N, N, N, 0, N, N),
    ("2024-01-08", "US", "search", 1, 1, 0, 0, 1, 0, -40, -40, 10, 50, 50),
    ("2024-01-22", "US", "search", 1, 0, 1, 0, 0, N, N, N, 0, N, N),
]

TREND_MOMENTUM = [
    ("2024-01-01", "DE", "search", 1, 2, 50, 50, N, "No Prior Week", 40, 50, 80, 80),
    ("2024-01-08", "DE", "search", 1, 2, 50, 50, 1, "No Change", 0, 50, 0, 40),
    ("2024-01-01", "US", "search", 2, 4, 50, 50, N, "No Prior Week", 100, 100, 100, 100),
    ("2024-01-08", "US", "search", 1, 1, 100, 75, 2, "Improving", 50, 100, 50, 75),
    ("2024-01-15", "US", "search", 0, 2, 0, 50, 0, "Declining", 30, 60, 50, 66.67),
    ("2024-01-22", "US", "search", 1, 2, 50, 50, N, "No Change", 0, 0, N, 66.67),
    ("2024-02-05", "US", "search", 0, 0, N, 50, N, "No Change", 0, 100, 0, 33.33),
    ("2024-02-12", "US", "search", 0, 2, 0, 16.67, N, "No Prior Week", 0, 100, 0, 16.67),
]

SD = "Scale down / deprioritize"
MO = "Maintain / optimize"
SU = "Scale up"

CHANNEL_PRIORITIZATION = [
    ("2024-01-01", N, "search", N, N, N, N, 0, N, N, N, N, N, N, N, N, 1, SD),
    ("2024-01-01", "DE", "search", 2.5, 40, 1, 100, 100, 40, 1, 1, 1, 1, 1, 1, 1, 1, SU),
    ("2024-01-01", "DE", "social", N, N, 0, N, 0, N, 1, 0, 1, 0, 1, 0.6667, 0.6667, 2, MO),
    ("2024-01-01", "US", "search", 1.5, 50, 1, 50, 150, 100, 2, 2, 1, 0, 0.375, 0.4583, 0.4583, 1, MO),
    ("2024-01-01", "US", "social", 1, 80, 2, 40, 80, 80, 1, 2, 0, 1, 0, 0.3333, 0.3267, 2, SD),
    ("2024-01-01", "US", "email", N, N, 1, N, 30, N, 1, 1, N, 0, N, N, N, 3, SD),
    ("2024-01-01", "US", "video", N, 0, 1, 0, 20, 0, 1, 1, N, 0, 1, N, N, 3, SD),
    ("2024-01-08", "DE", "search", N, N, 0, N, 0, N, 1, 0, N, 1, N, N, N, 1, SD),
    ("2024-01-08", "US", "search", 0.2, 50, 1, 100, 10, 50, 1, 1, 1, 1, 1, 1, 1, 1, SU),
    ("2024-01-22", "US", "search", N, N, 0, N, 0, N, 1, 0, N, 1, N, N, N, 1, SD),
]
