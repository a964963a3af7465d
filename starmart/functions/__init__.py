"""Column expressions used across the library; all run inside Spark's codegen."""

from starmart.functions.dates import day_type, flight_date, is_weekend, weekday_from_monday
from starmart.functions.measures import mean_4dp, present, whole_minutes

__all__ = ["day_type", "flight_date", "is_weekend", "weekday_from_monday",
           "mean_4dp", "present", "whole_minutes"]
