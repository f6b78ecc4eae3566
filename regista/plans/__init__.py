"""Whole loads: planning the periods to apply and running the monthly job."""
