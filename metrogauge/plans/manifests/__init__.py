"""Jobs for extract manifests."""
