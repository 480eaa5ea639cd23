"""patmill: patent export import as Spark DataFrame jobs.

Patent records from XML exports are enriched from lookup tables, validated,
numbered without gaps and split into seven related target tables plus audit
outputs. Every step is a DataFrame transformation, so the same code runs on a
laptop and on a cluster.
"""

__version__ = "0.1.0"
