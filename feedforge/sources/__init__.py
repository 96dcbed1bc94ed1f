"""Reading and writing raw tables, the landing zone, vendor requests and published models."""
