"""Brute-force reference queries that loop over whole recordings and share no code with the library."""
