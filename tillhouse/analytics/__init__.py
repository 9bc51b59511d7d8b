"""Business analytics on the silver tables, implemented as DataFrame transformations."""
