from tierhouse.cli import main

main()
