"""The taxi-trip preset: cleaning, marts, analytics, checks, warehouse and loads."""
