"""enrolcast: offer-to-enrolment forecasting on Spark.

The package builds point-in-time admissions cohorts from CRM, attendance and
event data, derives rule-based and nearest-location features, fits and
evaluates models, and writes dated predictions with a probability band and
the three main drivers of each row.  Every operator takes and returns Spark
DataFrames; only model-sized results (split tables, coefficients) are brought
to the Spark driver.
"""

__all__ = ["config"]
