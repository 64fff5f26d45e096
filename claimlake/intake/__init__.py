"""Look at incoming data before it is loaded, and at the warehouse afterwards, changing nothing.

Every function takes a session and a data folder, and runs one step or check of the loads alone.
"""
