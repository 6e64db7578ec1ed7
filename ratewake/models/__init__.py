"""Trend, reaction and volatility models, and their evaluation."""
