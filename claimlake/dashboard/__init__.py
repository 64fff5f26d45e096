"""Datasets for the executive dashboard, with one module per page.

Most accept ``slicers``, the filter values for any claim, incident, policy or customer attribute,
and many accept ``by``, the dimensions to group the measures by. Unlike in the reports, rates
default to 0 when there are no claims.
"""
