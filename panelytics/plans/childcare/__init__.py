"""Childcare demand forecasting and capacity planning by subzone."""
