"""tidemark: business-table analytics on Spark.

Order analytics, email-campaign response features and models, employee
promotion encoders and classifiers, and weekly product demand forecasting,
written as DataFrame jobs that partition and shuffle on Spark.
"""

__version__ = "0.1.0"
