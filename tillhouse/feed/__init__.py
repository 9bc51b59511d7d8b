"""Parse the source's HTTP responses into typed product and cart records."""
