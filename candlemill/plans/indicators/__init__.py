"""Analytics on minute bars."""
