"""Market-basket analysis on ``bid, item`` rows. Rows containing a null are ignored throughout."""
