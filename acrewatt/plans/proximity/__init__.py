"""Proximity analysis: the population near each facility and the facilities near each block group."""
