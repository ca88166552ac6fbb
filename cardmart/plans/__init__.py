"""Model layers (staging, dimensions, bridges, facts, marts) and the questions
asked of them.  Every function maps DataFrames to a DataFrame; nothing here
touches storage."""
