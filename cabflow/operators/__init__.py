"""Generic DataFrame operators: rule-based cleaning, profiling, data checks,
shares and ranks. Nothing here knows about taxis."""
