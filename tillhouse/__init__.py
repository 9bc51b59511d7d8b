"""Tillhouse: a Spark pipeline that loads a shop's JSON feeds into validated bronze, silver and gold tables."""
