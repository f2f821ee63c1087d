"""Sketch-based approximations for queries whose exact results require much larger shuffles."""
