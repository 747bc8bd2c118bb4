"""Query operators over the interaction log and the user extract.

Every function is lazy: it takes DataFrames and returns a DataFrame
without collecting, printing or changing session settings.
"""
