"""Scoring, segmentation and forecasting models. Features are built with DataFrames and models fitted with MLlib."""
