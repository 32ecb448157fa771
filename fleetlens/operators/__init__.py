"""Operators: functions from DataFrames to DataFrames, one per report or audit."""
