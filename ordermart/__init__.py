"""Retail order-data cleaning, star-schema modelling and reporting on Spark."""
