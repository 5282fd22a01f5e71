from helioframe.cli import main

main()
