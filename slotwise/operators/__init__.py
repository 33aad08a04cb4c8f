"""DataFrame operators of the booking service, grouped by area."""
