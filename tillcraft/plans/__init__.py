"""Jobs that compose operators into the silver, gold, load, report and refresh steps."""
