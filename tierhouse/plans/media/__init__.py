"""Video streaming analytics: viewing sessions from a CDC feed, viewing reports and a metrics layer."""
