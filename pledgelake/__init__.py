"""Spark jobs that turn a lender's appraisal forms and payout feed into pricing tables and price models."""

__version__ = "0.1.0"
