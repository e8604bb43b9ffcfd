"""DataFrame operators that produce exact results with balanced tasks under key skew."""
