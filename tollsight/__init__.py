"""tollsight: forecast which tagged vehicles will pass a toll plaza on a given day.

The library turns a toll transaction log into point-in-time features per
(plaza, date, tag), scores them with per-request logistic models, evaluates the
predictions against the plazas' own exit records, and profiles the log. Every
operator is a DataFrame-to-DataFrame function, so one Spark plan serves any
number of (plaza, date) requests.
"""

__version__ = "0.1.0"
