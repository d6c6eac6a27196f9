"""Jobs for processing web server access logs."""
