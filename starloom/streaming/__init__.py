"""The fact and daily revenue maintained from streams of order headers and lines."""
